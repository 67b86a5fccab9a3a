WITH opted_out AS (
    SELECT DISTINCT upper(digits) AS address
    FROM (SELECT regexp_replace(mac, '[ :-]', '', 'g') AS digits FROM opt_outs)
    WHERE regexp_full_match(digits, '[0-9A-Fa-f]{12}') AND digits <> '000000000000'
),
held AS (
    SELECT 'scans' AS source, store, mac FROM scans
    UNION ALL
    SELECT 'visit_history', store, mac FROM visit_history
)
SELECT source, store, count(address) AS erased_rows, count(*) - count(address) AS remaining_rows,
    count(DISTINCT address) AS erased_devices
FROM held LEFT JOIN opted_out ON address = translate(mac, 'abcdef :-', 'ABCDEF')
GROUP BY ALL
