"""``python -m postlake.llm``, or the file to hand to ``spark-submit``."""

from postlake.llm.cli import main

if __name__ == "__main__":
    main()
