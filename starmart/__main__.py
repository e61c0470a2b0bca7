"""Entry point for ``python -m starmart``, also usable as a ``spark-submit`` script."""

from starmart.cli import main

if __name__ == "__main__":
    main()
