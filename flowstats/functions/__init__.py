"""Column expressions shared by the jobs: line fields, timestamps, payloads, hashes."""
