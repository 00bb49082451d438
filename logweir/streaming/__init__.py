"""Building blocks of the streaming jobs: event time, sinks and checkpointed runs."""
