"""DataFrame operators: staging loads, marts, audits, reconciliation and
analyses.  Each takes and returns DataFrames; none reads or writes storage
except through arguments."""
