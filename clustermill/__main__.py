"""Entry point for ``python -m clustermill`` and for ``spark-submit``."""

from clustermill.cli import main

if __name__ == "__main__":
    main()
