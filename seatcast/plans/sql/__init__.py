"""Reference SQL for the jobs, one ``<job>.sql`` file per job.

Each file states what its job returns as plain SQL over views named like the
input tables (``card_taps``, ``roster`` ...), written independently of the
Spark plan (self-joins where the job uses windows, for example) so the two
can check each other.  :func:`reference_sql` returns a file's text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """SQL text of ``<job>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
