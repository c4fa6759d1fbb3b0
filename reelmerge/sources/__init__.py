"""Sources: feed tables of raw dump lines, dump files on storage, stored tables."""
