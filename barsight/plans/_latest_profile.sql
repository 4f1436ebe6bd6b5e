latest_profile AS (
    SELECT symbol, payload FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol
                                     ORDER BY fetched_at DESC, run_id DESC, payload DESC NULLS LAST) AS rn
        FROM company_profiles
    )
    WHERE rn = 1
)
