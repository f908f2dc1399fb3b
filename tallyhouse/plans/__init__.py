"""Multi-step pipelines. Each step is committed together with its completion record, so a restarted run
resumes where it stopped. Scheduling is left to the caller."""
