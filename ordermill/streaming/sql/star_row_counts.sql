-- The sizes of the seven tables.
SELECT table_name, row_count FROM {{ star_key_counts }}
