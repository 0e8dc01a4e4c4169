"""DuckDB reference queries for `tablehaul.jobs.unloads`."""

from tablehaul.jobs.inputs_sql import TRANSACTION_TEXTS

_TEXTS = f"[{', '.join(TRANSACTION_TEXTS.values())}]"

UNLOAD_CSV = rf"""
SELECT segment_no, array_to_string([
    CASE WHEN t IS NULL THEN ''
         WHEN t = '' OR regexp_matches(t, '[,"\r\n]') THEN '"' || replace(t, '"', '""') || '"' ELSE t END
    FOR t IN {_TEXTS}], ',') AS record_text
FROM src_transactions
"""

UNLOAD_TEXT_FORMAT = rf"""
SELECT array_to_string([
    coalesce(t.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r'), '\N')
    FOR t IN {_TEXTS}], chr(9)) AS record_text
FROM src_transactions
"""

UNLOAD_FIXED_WIDTH = r"""
WITH texts AS (
    SELECT concat(trans_id) AS a, concat(trans_date) AS b, concat(amount) AS c, concat(region) AS d, concat(memo) AS e
    FROM src_transactions
)
SELECT rpad(a, 20, ' ') || rpad(b, 10, ' ') || rpad(c, 14, ' ') || rpad(d, 10, ' ') || rpad(e, 40, ' ') AS record_text
FROM texts
WHERE length(a) <= 20 AND length(b) <= 10 AND length(c) <= 14 AND length(d) <= 10 AND length(e) <= 40
  AND NOT regexp_matches(d || e, '[\r\n]')
"""

UNLOAD_LEGACY_ENCODING = r"""
SELECT * FROM src_transactions WHERE NOT regexp_matches(concat(region, status, memo), '[^\x00-\xFF]')
"""

EXTERNAL_TABLE_ROUND_TRIP = """
SELECT unnest(['csv', 'text', 'parquet']) AS file_format, doc_id, lang, source, n_chars, md5(text) AS text_md5
FROM documents
"""
