"""End-to-end jobs (annotation, exploration) and named query builders."""
