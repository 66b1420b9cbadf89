"""Table-to-table transformations: cleaning, dimensional modelling, audits, reports and panels."""
