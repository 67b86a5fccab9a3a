WITH cleaned AS (
    SELECT store, mac, regexp_replace(mac, '[ :-]', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '[0-9A-Fa-f]{12}') THEN upper(digits) END AS address,
        address <> '000000000000' AS is_device
    FROM scans
)
SELECT store, count(*) FILTER (address IS NULL) AS invalid_scans,
    count(*) FILTER (NOT is_device) AS blank_scans,
    count(DISTINCT mac) FILTER (is_device) AS spellings,
    count(DISTINCT address) FILTER (is_device) AS devices,
    count(DISTINCT address) FILTER (address[2] IN ('2', '6', 'A', 'E')) AS private_devices
FROM cleaned
GROUP BY ALL
