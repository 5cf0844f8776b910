"""Load monitoring reports built from the job log and the message log."""
