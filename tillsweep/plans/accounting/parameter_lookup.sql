SELECT lodgement_nr, created_ts, e.trace, e.remitter, e.gst,
    s.trace AS active_trace, s.remitter AS active_remitter, s.gst AS active_gst,
    [e.trace, e.remitter, e.gst] IS NOT DISTINCT FROM [s.trace, s.remitter, s.gst] AS is_current
FROM ledger_entries e, ${active_settings} s
