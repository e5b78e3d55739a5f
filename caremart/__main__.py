"""Entry point for ``python -m caremart``."""

from caremart.cli import main

if __name__ == "__main__":
    main()
