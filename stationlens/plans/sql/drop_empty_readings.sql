SELECT * FROM archive_descriptions
