SELECT * FROM archive_differences
