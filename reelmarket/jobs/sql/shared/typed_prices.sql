-- The price lines without their updates.
-- uses: typed_lines
SELECT * FROM typed_lines WHERE load_no = 1
