"""Jobs over the warehouse layers: ingest, star schema, marts, single day and backfill."""
