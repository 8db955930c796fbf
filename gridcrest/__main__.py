from gridcrest.cli import main

main()
