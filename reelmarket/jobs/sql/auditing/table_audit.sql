-- uses: table_sizes
SELECT * FROM (
    SELECT table_name, true AS table_exists, total_rows, column_count,
           least(total_rows, 10)::INT AS preview_rows
    FROM table_sizes
    UNION ALL
    SELECT 'fact_table', false, NULL, NULL, NULL)
