"""Message decoding and encoding, the Avro codec, and Structured Streaming jobs with exactly-once sinks."""
