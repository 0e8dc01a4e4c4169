"""DuckDB reference queries for `tablehaul.jobs.values`."""

ENCODE_NESTED_VALUES = r"""
SELECT account_id,
    CASE WHEN tags IS NOT NULL THEN concat('{', array_to_string([
        CASE WHEN t IS NULL THEN 'NULL'
             WHEN t = '' OR regexp_full_match(t, '[Nn][Uu][Ll][Ll]') OR regexp_matches(t, '[{},"\\ \t\r\n]')
             THEN '"' || t.replace('\', '\\').replace('"', '\"') || '"' ELSE t END
        FOR t IN tags], ','), '}') END AS tags_text,
    CASE WHEN address IS NOT NULL THEN '(' || array_to_string([
        CASE WHEN t IS NULL THEN ''
             WHEN t = '' OR regexp_matches(t, '[(),"\\ \t\r\n]')
             THEN '"' || t.replace('\', '\\').replace('"', '""') || '"' ELSE t END
        FOR t IN [address.street, address.city, address.zip::VARCHAR]], ',') || ')' END AS address_text,
    CASE WHEN closed_on <= opened_on THEN 'empty'
         ELSE concat(if(opened_on IS NULL, '(', '['), opened_on, ',', closed_on, ')') END AS period_text
FROM src_accounts
"""

DECODE_RANGES = r"""
WITH parts AS (
    SELECT value_id, range_text,
           regexp_full_match(range_text, '[\[(](-?\d{1,10}(\.\d\d?)?)?,(-?\d{1,10}(\.\d\d?)?)?[\])]') AS well_formed,
           try_cast(split_part(range_text[2:-2], ',', 1) AS DECIMAL(12,2)) AS low,
           try_cast(split_part(range_text[2:-2], ',', 2) AS DECIMAL(12,2)) AS high,
           range_text[1] = '[' AND low IS NOT NULL AS low_inc, range_text[-1] = ']' AND high IS NOT NULL AS high_inc
    FROM text_values
)
SELECT value_id,
       CASE WHEN range_text IS NULL THEN 'absent' WHEN range_text = 'empty' THEN 'empty'
            WHEN NOT well_formed OR low > high THEN 'invalid'
            WHEN low = high AND NOT (low_inc AND high_inc) THEN 'empty' ELSE 'ok' END AS state,
       if(state = 'ok', low, NULL) AS lower_bound, if(state = 'ok', high, NULL) AS upper_bound,
       if(state = 'ok', low_inc, NULL) AS lower_inc, if(state = 'ok', high_inc, NULL) AS upper_inc
FROM parts
"""
