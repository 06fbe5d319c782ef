"""Run a corpus job: `python -m recolake.llm JOB --data FOLDER`."""

from recolake.llm.cli import main

if __name__ == "__main__":
    main()
