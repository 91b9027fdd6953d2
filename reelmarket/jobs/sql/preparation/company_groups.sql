WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT old_symbol AS near, new_symbol AS far FROM symbol_aliases
        UNION ALL SELECT new_symbol, old_symbol FROM symbol_aliases
        UNION ALL SELECT a.symbol, b.symbol
                  FROM symbol_meta AS a JOIN symbol_meta AS b USING (security_name)
        UNION ALL SELECT symbol, symbol FROM symbol_meta)
    WHERE near IS NOT NULL AND far IS NOT NULL
), reachable AS (
    SELECT DISTINCT near AS symbol, near AS reached FROM links
    UNION
    SELECT symbol, far FROM reachable JOIN links ON near = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY ALL
