"""``python -m holdfast.llm JOB DATA_DIR [--output-dir DIR] [job options]``."""

from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
