"""Where data comes from and goes to: tables, rules, suites, export files and batch folders."""
