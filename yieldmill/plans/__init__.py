"""Multi-step jobs: extraction, warehouse build, publication, backfill and full refresh."""
