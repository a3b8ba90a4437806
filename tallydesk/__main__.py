from tallydesk.cli import main

main()
