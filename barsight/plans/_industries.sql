{latest_profile},
industries AS (
    SELECT l.symbol,
           CASE WHEN json_valid(p.payload) AND json_type(p.payload) = 'OBJECT'
                THEN coalesce(json_extract_string(p.payload, '$.industry'), 'N/A') END AS industry
    FROM listing l LEFT JOIN latest_profile p ON p.symbol = l.symbol
)
