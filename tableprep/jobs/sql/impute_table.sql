WITH present AS (
    SELECT * REPLACE (if(isnan(rent), NULL, rent) AS rent) FROM venues
)
SELECT
    venue_id,
    CASE WHEN avg((COLUMNS('name|city|code') IS NULL)::DOUBLE) OVER () <= 0.5
        THEN coalesce(
            COLUMNS('name|city|code'),
            mode(COLUMNS('name|city|code') ORDER BY COLUMNS('name|city|code')) OVER ()
        )
    END,
    CASE WHEN avg((COLUMNS('rent|seats|spaces') IS NULL)::DOUBLE) OVER () <= 0.5
        THEN coalesce(
            COLUMNS('rent|seats|spaces'),
            min(COLUMNS('rent|seats|spaces')) OVER ()
        )
    END,
    CASE WHEN avg((fax IS NULL)::DOUBLE) OVER () <= 0.5
        THEN coalesce(fax, mode(fax ORDER BY fax) OVER ())
    END AS fax
FROM present
