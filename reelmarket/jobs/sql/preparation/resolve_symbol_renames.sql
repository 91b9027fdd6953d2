WITH RECURSIVE renames AS (
    SELECT * FROM symbol_aliases WHERE old_symbol <> new_symbol
), walks AS (
    SELECT symbol, symbol AS reached, [symbol] AS visited
    FROM (SELECT symbol FROM price_rows UNION SELECT old_symbol FROM symbol_aliases)
    UNION ALL
    SELECT symbol, new_symbol, list_append(visited, new_symbol)
    FROM walks JOIN renames ON old_symbol = reached
    WHERE NOT list_contains(visited, new_symbol)
), ends AS (
    SELECT *, reached IN (SELECT old_symbol FROM renames) AS in_loop FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY symbol)
)
SELECT symbol, if(in_loop, NULL, reached) AS final_symbol,
       if(in_loop, NULL, len(visited) - 1)::INT AS hops, in_loop,
       (SELECT count(*) FROM price_rows WHERE price_rows.symbol = ends.symbol) AS price_count
FROM ends
