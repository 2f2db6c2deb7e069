SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after, column_names FROM tables_provision
