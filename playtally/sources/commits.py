"""Output committer options that control what a killed job leaves behind."""

import secrets

# Publish each task's output on task commit rather than job commit. This preserves the responses that an
# interrupted job had already received from an external service.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def isolated_staging_options() -> dict[str, str]:
    """Return options that give a write its own staging directory.

    By default, all writes to a path share a staging directory, and a job commit publishes everything in it.
    That would include the completed tasks of a killed job, duplicating rows the new job has just rewritten.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}
