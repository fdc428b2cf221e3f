"""Data sources: landed tables, the archived message log and the live Kafka broker."""
