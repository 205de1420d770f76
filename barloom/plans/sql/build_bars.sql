SELECT * EXCLUDE (last_received_at) FROM $stream_build_bars
