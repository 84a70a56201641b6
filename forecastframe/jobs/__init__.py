"""End-to-end jobs that read raw input, apply the operators, and write or return the results."""
