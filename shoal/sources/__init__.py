"""Source tables: declared schemas, the release-folder catalog, file and database readers."""
