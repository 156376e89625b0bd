"""Jobs built from the operators: silver models, ingest, compaction, reports."""
