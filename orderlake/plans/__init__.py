"""Multi-step plans that read and write the stored layers: validation, marts, raw upkeep, ingestion."""
