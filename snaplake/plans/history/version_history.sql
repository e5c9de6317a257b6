SELECT * FROM record_versions
