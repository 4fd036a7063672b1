"""End-to-end analyses, jobs and table maintenance built from the operators."""
