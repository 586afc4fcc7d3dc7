"""Pure DataFrame transformations.

``models`` builds dimensions and daily facts, ``marts`` the rankings and
totals over them, ``filters`` the reusable row filters, ``logs`` the access-log
analysis, ``quality`` duplicate and loaded-day queries, ``checks`` the gates
that stop a job, and ``landing_quality`` the landed-file checks.
"""
