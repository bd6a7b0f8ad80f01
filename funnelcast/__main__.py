"""Entry point for ``python -m funnelcast``."""

from funnelcast.cli import main

if __name__ == "__main__":
    main()
