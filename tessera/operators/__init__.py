"""Generic DataFrame operators: relational, nesting, quality gates, mutations,
role policies and table profiles.  None knows about taxis."""
