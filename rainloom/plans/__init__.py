"""End-to-end jobs: each reads its input from a folder, runs the operators and writes its output."""
