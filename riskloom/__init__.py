"""riskloom: loan-portfolio risk analytics as Spark DataFrame jobs.

The package turns four raw lending tables (applications, bureau credits,
prior applications and installment payments) into one risk profile per
applicant, and derives default rates, expected loss, late-payment trends,
scorecards, cohort reports and stress scenarios from it.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own Column
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

from riskloom.sources.tables import LendingTables, read_lending_tables

__all__ = ["LendingTables", "read_lending_tables"]
