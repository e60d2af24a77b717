-- One row per cell of the raw delivery.
SELECT src_ord, column_name, cell
FROM raw_postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord))))
