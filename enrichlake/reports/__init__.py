"""Reports on physique, medals, teammates and head-to-head records."""
