"""hiringlake: a Spark warehouse for job-board postings.

Saved search responses are normalized into daily extracts, kept as a bronze
history, cleansed into a current silver state, modelled as a star schema and
summarized into hiring, salary, skill, location and benefit marts.
"""

__version__ = "0.1.0"
