"""Jobs over a folder of claim tables: features, training sets, grading, reports, storage."""
