SELECT DISTINCT symbol_meta.*, sector_name FROM symbol_meta JOIN sector_map USING (symbol)
