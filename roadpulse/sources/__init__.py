"""Sources and sinks: stored tables, the topic (Kafka or files), the JSON-lines lake."""
