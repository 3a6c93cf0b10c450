"""wordsnap: word counts over text and comparisons of daily metric snapshots, on Spark.

The library is a set of plain DataFrame functions grouped by role:

- ``wordsnap.functions``: column expressions (tokenizers, strict JSON checks, globs, numbers).
- ``wordsnap.sources``: reading and writing tables, text files and JSON records.
- ``wordsnap.operators``: counting, joining, merging and reshaping steps.
- ``wordsnap.plans``: named end-to-end jobs that read a folder of tables.
- ``wordsnap.streaming``: the incremental versions of the jobs, on Structured Streaming.
"""

from wordsnap.session import build_session, new_work_dir, workspace

__all__ = ["build_session", "new_work_dir", "workspace"]
