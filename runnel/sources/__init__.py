"""Sources and sinks: topic archives and live topics, the status feed,
literal message lists, consumer offsets and output topics or folders."""
