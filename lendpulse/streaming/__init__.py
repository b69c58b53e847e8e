"""Structured Streaming versions of the incremental jobs.

* ``accepts``   daily distinct accepted applicants over applications as they
  load; a late or repeated row only counts when its applicant is new for
  that day.
* ``segments``  accepted and originated counts per day and customer segment,
  from which the conversion alerts can be graded.
* ``history``   folds arriving metric rows into the stored history (last
  write per key wins) and rebuilds the serving rows after every batch.

All read a folder of Parquet files as a stream, keep their progress in a
checkpoint folder so a restarted query resumes where it stopped, and are
normally run with ``trigger(availableNow=True)`` by a scheduler.
"""
