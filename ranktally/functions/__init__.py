"""Column functions: spelling normalisation, ballot scoring, form dates and
fingerprints.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
