"""Structured Streaming jobs: snapshot files and API responses processed as
they arrive, with checkpoints in the shared folder so a stopped job resumes
where it left off."""
