"""A trigram index of documents, with queries derived from regular expressions (Cox 2012).

Each posting list is stored as bitmaps over blocks of 64 consecutive doc_ids. This spreads a very
common trigram over many rows, and makes intersection and union of lists bitwise operations.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
)

from tillsweep.llm.expressions import array_literal, evaluate_once

# Maximum size of a subpattern's exact string set; beyond it, the analysis uses a looser query.
MAX_EXACT_STRINGS = 12
# Syntax that Java (which runs the pattern) interprets differently from Python (which analyzes it):
# vertical whitespace, three-digit escapes, grapheme boundaries and nested character classes.
_JAVA_SYNTAX = re.compile(r"\\v|\\[0-9]{3}|\\b\{|\[\^?\]?[^\[\]]*\[")
_ESCAPED_DELIMITER = re.compile(r"\\[\\\[\]]")


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of a block's matching documents, given a map of trigram to bitmap."""
        bitmaps = (
            (
                coalesce(postings[term], lit(0))
                if isinstance(term, str)
                else term.bitmap(postings)
            )
            for term in self.terms
        )
        if self.needs_all:
            return reduce(lambda a, b: a.bitwiseAND(b), bitmaps, lit(-1).cast("bigint"))
        return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)


MATCH_ALL = Query(needs_all=True, terms=())


def regex_to_trigram_query(pattern: str) -> Query:
    """Return a trigram query that the lowercased text must satisfy whenever the pattern matches.

    Return `MATCH_ALL` if no trigram is required or Python cannot parse the pattern as Java does.
    """
    if _JAVA_SYNTAX.search(_ESCAPED_DELIMITER.sub(".", pattern)):
        return MATCH_ALL
    try:
        parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _to_query(_analyze_sequence(parsed))


def doc_block_id(doc_id: Column) -> Column:
    return shiftright(doc_id.cast("bigint"), 6)


def doc_bit_mask(doc_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(doc_id, 64).cast("int")
    )


def build_index(documents: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build a (trigram, block, bitmap) index over the full lowercased texts.

    Persist the full index to support future patterns. For a one-off search, pass `only` to build
    just the posting lists it needs. Rows with a null text or null doc_id are not indexed.
    """
    if only is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lower("text"), lit("(?s)(?=(...))"), 1)
        )
    else:
        requested = array_literal(sorted(only), "string")
        doc_trigrams = evaluate_once(
            lower("text"), lambda text: F.filter(requested, lambda t: text.contains(t))
        )
    doc_id = col("doc_id")
    return (
        documents.where(doc_id.isNotNull())
        .select(doc_id, explode(doc_trigrams).alias("trigram"))
        .groupBy("trigram", doc_block_id(doc_id).alias("block"))
        .agg(bit_or(doc_bit_mask(doc_id)).alias("bitmap"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return (block, bitmaps), with one bitmap per query, for blocks that match any query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap")))
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            evaluate_once(
                postings, lambda p: array(*(q.bitmap(p) for q in queries))
            ).alias("bitmaps")
        )
        .where(exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def _analyze_sequence(nodes: Iterable) -> set[str] | Query:
    """Return the exact strings a node sequence matches if there are few, else the implied query."""
    subqueries, exact_strings = [], {""}
    for node in nodes:
        part = _analyze_node(*node)
        if isinstance(part, Query):
            subqueries += [_to_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            subqueries.append(_to_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _and_query([*subqueries, _to_query(exact_strings)])
        if subqueries
        else exact_strings
    )


def _analyze_node(opcode, args) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if args < 128:
            return {chr(args).lower()}
        case syntax.RANGE if args[1] - args[0] < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, c) for c in range(args[0], args[1] + 1)]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in args])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in args[1]]
            )
        case syntax.SUBPATTERN if not args[1] & re.UNICODE:
            return _analyze_sequence(args[3])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(args)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = args
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_alternation(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        if len(exact_strings := set().union(*parts)) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _or_query([_to_query(part) for part in parts])


def _to_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _or_query(
        [_and_query([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(part)]
    )


def _and_query(terms: list[Query | str]) -> Query:
    required = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return (
        required[0]
        if len(required) == 1 and isinstance(required[0], Query)
        else Query(True, required)
    )


def _or_query(queries: list[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(False, alternatives)
