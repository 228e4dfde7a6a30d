"""Table operators: dictionary building, tagging, encoding, splitting, reports and checks."""
