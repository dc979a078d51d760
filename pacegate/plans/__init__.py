"""The end-to-end enforcement pipeline and the job catalogue."""
