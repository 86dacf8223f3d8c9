"""Run a job from the command line: `python -m shareledger JOB FOLDER [options]`."""

from shareledger.cli import main

main()
