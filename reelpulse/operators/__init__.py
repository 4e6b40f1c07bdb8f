"""DataFrame -> DataFrame operators: validation, catalogue, enrichment,
windowed statistics, running statistics, anomalies and watermark analysis."""
