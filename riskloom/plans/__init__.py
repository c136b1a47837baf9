"""End-to-end batch jobs that chain operators, report on the data and write the outputs."""
