"""Test running operators from the command line."""

import pytest

from tests.helpers import collect_rows
from tests.llm.corpora import documents, read_parquet_rows
from tillsweep.llm.__main__ import main


def test_job_writes_output(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    output_path = tmp_path / "chats.parquet"
    main(
        ["formatted_chats", "--input", str(data_dir), "--output", str(output_path)],
        spark,
    )
    expected = {row["conv_id"] for row in read_parquet_rows(data_dir, "conversations")}
    assert sorted(
        row["conv_id"] for row in read_parquet_rows(tmp_path, "chats")
    ) == sorted(expected)


def test_pattern_search_reuses_stored_index_for_new_rule(spark, tmp_path):
    # The ticket numbers are synthetic.
    texts = ["see TICKET=42 and TICKET=7", None, "ticket=1"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    input_args = ["--input", str(tmp_path)]
    index_path = f"{tmp_path}/index"
    output_path = f"{tmp_path}/found"
    main(["trigram_index", *input_args, "--output", index_path], spark)
    search_args = [
        "--index-path",
        index_path,
        "--rules",
        "ticket=TICKET=[0-9]+",
        "--output",
        output_path,
    ]
    main(["pattern_search", *input_args, *search_args], spark)
    assert collect_rows(spark.read.parquet(output_path)) == [
        (0, 4, 13, "ticket"),
        (0, 18, 26, "ticket"),
    ]


def test_ablations_require_only_stored_ledger(spark, tmp_path, capsys):
    documents(spark, ["too few words", ""]).write.parquet(
        f"{tmp_path}/in/documents.parquet"
    )
    main(
        [
            "quality_ledger",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/ledger",
        ],
        spark,
    )
    main(["quality_ablations", "--input", f"{tmp_path}/ledger"], spark)
    assert "|too_short|2|2|3|" in capsys.readouterr().out.replace(" ", "")


def test_hard_negatives_accepts_score_window_and_anchor_options(spark, tmp_path):
    rows = [(7, [1.0], 0), (1, [1.0], 0), (2, [0.9375], 1), (3, [0.5], 1)]
    embeddings = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    options = ["--anchor-every", "7", "--mining", "negatives=1,most_percent=95"]
    main(
        [
            "hard_negatives",
            "--input",
            str(tmp_path),
            "--output",
            f"{tmp_path}/o",
            *options,
        ],
        spark,
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/o")) == [
        (7, 1, 1, 2, 256 * 256, 256 * 240)
    ]


def test_collocations_and_packing_accept_size_options(spark, tmp_path):
    texts = ["new york. old town"] * 2 + ["old"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    input_args = ["--input", str(tmp_path)]
    phrases_path = f"{tmp_path}/a"
    packed_path = f"{tmp_path}/b"
    size_args = ["--counting", "min_count=2,longest=2,n_shards=1", "--top", "1"]
    main(["collocations", *input_args, *size_args, "--output", phrases_path], spark)
    assert collect_rows(spark.read.parquet(phrases_path), "phrase", "a") == [
        ("new york", 2)
    ]
    main(
        ["packed_pieces", *input_args, "--capacity", "3", "--output", packed_path],
        spark,
    )
    assert (
        max(map(sum, collect_rows(spark.read.parquet(packed_path), "offset", "length")))
        == 3
    )


@pytest.mark.parametrize(
    "change", ["negatives=0", "unknown=1", "negatives", "positives=many"]
)
def test_rejects_invalid_setting_before_running_job(change, capsys):
    with pytest.raises(SystemExit):
        main(["hard_negatives", "--input", "unread", "--mining", change])
    assert "invalid settings value" in capsys.readouterr().err
