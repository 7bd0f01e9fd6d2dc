"""Load jobs, the run log, load reports, and the jobs over a snapshot folder."""
