"""End-to-end jobs. Each public job takes a session and the folder holding the input tables; SQL constants beside a job state the same result in plain SQL."""
