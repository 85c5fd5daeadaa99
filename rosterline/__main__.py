from rosterline.cli import main

main()
